"""Incremental processing of arriving extracts with Structured Streaming.

Arriving files are read as a stream with the declared schema.  Plain ingest
uses the file sink, whose commit log gives exactly-once output.  Jobs that
must revise earlier results (latest admissions, daily counts, newest
agreements) use ``foreachBatch`` with writes that are idempotent per batch: new
rows are appended to a partitioned history only if not already there, and only
the output partitions the batch touches are recomputed, from the stored output
and the touched history partitions, and replaced (dynamic partition
overwrite).  A batch replayed after a failure therefore changes nothing, and a
restarted query resumes from its checkpoint.
"""
