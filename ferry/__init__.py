"""ferry: load and synchronise warehouse tables with Spark.

Sub-packages: ``sources`` (scans, key-range extraction, catalog discovery),
``functions`` (JSON text and type rules as column expressions), ``operators``
(conformance, nested values, merges, replay safety, sinks), ``plans`` (multi-target
sync and ready-made jobs) and ``streaming`` (restartable streaming loads).
"""
