"""stellarlake: Spark jobs for space-station positions and near-Earth-object approaches.

Raw JSON snapshots land in a landing table (one row per landed file). The jobs parse them with
declared schemas, validate, enrich and deduplicate them (first arrival wins), append only
unseen keys to the two stored tables, and compute the fixed reports and the quality and
monitoring views over both layers. Everything is expressed with the DataFrame and Structured
Streaming APIs so that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
