"""Structured Streaming jobs: ingest export lines, refresh the matrix and the
fixed profile's recommendations as entries arrive.

Every job runs ``foreachBatch`` with a checkpoint folder, so a restart resumes
after the last committed batch.  Each batch writes its outputs into its own
``batch_id=<n>`` partition with dynamic partition overwrite: a batch that is
run again after a failure replaces its own earlier output and nothing else,
which makes every sink exactly-once.
"""
