SELECT * EXCLUDE (last_seq) FROM {{stream_offer_upsert}}
