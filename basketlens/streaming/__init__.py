"""Structured Streaming versions of the incremental analyses.

Every job reads purchase lines as a file stream with the declared schema,
keeps its progress in a checkpoint folder, and can be stopped and restarted
at any point without losing or doubling lines.  Three sink patterns are used:

* file sink (append) for stateless line outputs, exactly once through the
  sink's commit log;
* a changelog of state-store aggregates (update mode): each micro-batch
  writes the groups it changed into its own epoch partition, replacing that
  partition on a replay, and readers keep each group's latest epoch;
* per-epoch deltas for state that a state-store aggregate cannot hold
  (pairs across batches, distinct commodities): each batch writes the
  change it causes, computed only from earlier epochs, and readers sum them.
"""
