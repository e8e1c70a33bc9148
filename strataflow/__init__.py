"""strataflow: layered daily snapshot loads on Spark.

Market snapshots land as raw JSON objects (bronze), are typed into Parquet
partitions (silver) and kept current in a fact table (gold) with keyed
delete-insert upserts.  Quality checks gate every layer in a
write-audit-publish flow, and a catalog audit lints the YAML metadata
contracts of the models.  Every operator is a DataFrame transformation over
any number of coins and dates at once.
"""

__version__ = "0.1.0"
