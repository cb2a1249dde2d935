-- The stored statistics rows.
SELECT doc_id, time, link, vcount, vspeed, speed_sum, speed_n FROM link_stat_docs
