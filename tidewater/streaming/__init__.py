"""Structured Streaming versions of the current-state reports.

Export histories arrive one load at a time. The newest version seen of every record is
kept, and each load gives signed changes (retract the old contribution, add the new one);
sinks fold those changes into small daily tables or a change log. The query's checkpoint
holds its progress and every stored row is keyed by the micro-batch id, so a restarted
query neither loses nor double-counts a load.
"""
