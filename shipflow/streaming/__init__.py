"""Structured Streaming jobs for landed sheet polls and exports.

Every past hour can be corrected by a later poll, so late data always wins and no watermark is
used: each micro-batch is merged into the stored table by source order, which makes the final
state independent of how files are split into batches and harmless to replay.
"""
