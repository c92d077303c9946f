SELECT record_no,
       concat_ws(',',
           CASE WHEN isinf(latitude) OR isinf(longitude) OR isinf(depth) OR isinf(magnitude)
                THEN 'infinite' END,
           CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_range' END,
           CASE WHEN latitude IN (-90, 90) THEN 'pole' END,
           CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_range' END) AS problems,
       latitude, longitude
FROM complete_quakes WHERE problems <> ''
