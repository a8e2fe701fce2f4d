"""Governed supply-chain analytics on Spark: shipment scoring under competing
OTIF definitions, monthly marts, KPI reports, governance, lineage, rules,
batch and streaming jobs. See ``supplyscope.queries.QUERIES`` for the catalogue."""
