"""Structured Streaming forms of the call-log jobs.

Every stream writes through ``foreachBatch`` into folders named by batch id
under one sink folder. A batch replayed after a failure overwrites its own
folder, and de-duplication looks only at other batches' folders, so a restart
from the checkpoint neither loses nor repeats rows. No watermark drops late
calls: de-duplication is checked against the stored data instead of state.
"""
