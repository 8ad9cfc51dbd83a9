"""The warehouse jobs.

Each public job takes a Spark session and the folder holding the input tables
(``case_feed``, ``case_current``, the ``*_members`` dimensions,
``case_fact_prior``, ``region_manifest``) and returns a DataFrame. Jobs that
persist tables keep them in a fresh folder under the cluster's shared root
(``spark.checkpoint.dir``, else the SQL warehouse folder).
"""
