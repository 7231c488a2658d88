"""Structured Streaming versions of the measurement jobs for live logs.

Stream rows of one request arrive interleaved with other requests and may be
late by days in event time, so requests are closed by completeness (every
``seq`` from the start marker through the end marker has arrived), not by an
event-time watermark. Closed requests are folded with the batch operators,
so streaming and batch results agree by construction. Sinks are written per
micro-batch id, which makes a replayed batch overwrite rather than duplicate.
Between micro-batches, open requests and past readings lie in stored tables.
"""
