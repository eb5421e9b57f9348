"""Predictive monitoring: next activity and remaining work.

Models are fitted per log on the prefixes of training cases and score every
case at once.  Features and targets are built with window functions over the
case order (see ``flowlens.operators.sequence``).
"""
