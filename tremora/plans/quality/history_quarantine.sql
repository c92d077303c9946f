WITH checked AS (
    SELECT record_no, [
        CASE WHEN coalesce(r.date, '') = '' THEN 'date:missing'
             WHEN t.day IS NULL THEN 'date:malformed' END,
        CASE WHEN coalesce(r.latitude, '') = '' THEN 'latitude:missing'
             WHEN t.latitude IS NULL THEN 'latitude:malformed'
             WHEN isnan(t.latitude) THEN 'latitude:nan' END,
        CASE WHEN coalesce(r.longitude, '') = '' THEN 'longitude:missing'
             WHEN t.longitude IS NULL THEN 'longitude:malformed'
             WHEN isnan(t.longitude) THEN 'longitude:nan' END,
        CASE WHEN coalesce(r.type, '') = '' THEN 'type:missing' END,
        CASE WHEN coalesce(r.depth, '') = '' THEN 'depth:missing'
             WHEN t.depth IS NULL THEN 'depth:malformed'
             WHEN isnan(t.depth) THEN 'depth:nan' END,
        CASE WHEN coalesce(r.magnitude, '') = '' THEN 'magnitude:missing'
             WHEN t.magnitude IS NULL THEN 'magnitude:malformed'
             WHEN isnan(t.magnitude) THEN 'magnitude:nan' END,
        CASE WHEN coalesce(r.magnitude_type, '') = '' THEN 'magnitude_type:missing' END,
        CASE WHEN coalesce(r.id, '') = '' THEN 'id:missing' END
    ] AS faults
    FROM quake_history r JOIN history_typed t USING (record_no)
)
SELECT record_no, array_to_string(faults, ',') AS reasons, list_count(faults)::INT AS fault_count
FROM checked WHERE list_count(faults) > 0
