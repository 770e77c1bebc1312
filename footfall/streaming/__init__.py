"""Tables maintained incrementally with Structured Streaming.

Every row is counted exactly once, even if late or duplicated, and jobs resume from their
checkpoints. This rules out watermarks, and without one Spark's stateful operators would keep every
ID ever seen on the executors. Job state is therefore stored in Parquet tables, from which each
micro-batch reads only the ID ranges it affects.

Each job stores its checkpoint and tables in one directory, which must be kept or deleted as a unit.
"""
