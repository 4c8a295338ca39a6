FROM {{stat_ingest_job}}
