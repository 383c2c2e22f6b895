"""Structured Streaming jobs that read warehouse table files and incrementally update output tables.

Each job processes all available data and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint. Set ``Pace.interval`` to keep a job running instead.

No job uses a watermark: sessions can arrive weeks late, and results must not depend on arrival
order, batch boundaries or restarts.
"""

from wayfolk.streaming.runner import Pace

__all__ = ["Pace"]
