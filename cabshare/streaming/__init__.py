"""Structured Streaming jobs over trip files that arrive in an inbox folder.

Records can arrive months late, and a meter with a reset clock can date them years in the future.
A watermark would drop the late records, and one future-dated record would advance it far enough to
drop everything else, so no job uses one. Trip state is instead stored in tables partitioned by
pickup month, and each micro-batch reads only the months it affects. Only ``closing`` evicts state,
based on the arrival times reported by the source.
"""
