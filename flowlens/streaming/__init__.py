"""Work on event logs while they arrive.

``stream_uploads`` watches an upload folder and stores each new file as a log;
``stream_case_status`` keeps the current state of every case as lines arrive.
"""

from flowlens.streaming.case_status import current_status, stream_case_status
from flowlens.streaming.uploads import stream_uploads

__all__ = ["current_status", "stream_case_status", "stream_uploads"]
