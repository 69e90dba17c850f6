"""Streaming jobs that incrementally update result tables from data arriving in any order.

Each `maintain_*` function returns a stream writer that can be started with any trigger. Each
`stream_*` job runs one over all available data in a directory and returns the result; rerunning
with the same `out_dir` resumes from the checkpoint. Uploads can arrive weeks late and must still be
processed, so no stream has a watermark. Static inputs, such as thresholds and rules, are read once
per run.
"""
