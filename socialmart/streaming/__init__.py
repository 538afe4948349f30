"""Structured Streaming forms of the loads, the history merge and the score rebuild.

Each job reads its inputs with ``readStream``, keeps its progress in a checkpoint
location, and writes through ``foreachBatch`` with writes keyed by the micro-batch id,
so a restart from saved progress neither loses nor repeats rows.
"""
