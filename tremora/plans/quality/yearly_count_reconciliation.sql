WITH judged AS (
    SELECT year, magnitude,
           coalesce(NOT isnan(magnitude), false) AS measured,
           coalesce(NOT (isnan(latitude) OR isnan(longitude) OR isnan(depth)), false) AS placed,
           coalesce(id <> '' AND type <> '' AND magnitude_type <> '', false) AS labeled
    FROM dated_records
)
SELECT year, count(*) AS counted_rows,
       count(*) FILTER (NOT measured) AS lost_magnitude,
       count(*) FILTER (measured AND NOT placed) AS lost_position,
       count(*) FILTER (measured AND placed AND NOT labeled) AS lost_labels,
       count(*) FILTER (measured AND placed AND labeled) AS clean_rows,
       year IN (SELECT year FROM yearly_table) AS in_frequency_table
FROM judged GROUP BY year
