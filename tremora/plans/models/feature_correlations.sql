WITH ranked AS (
    SELECT record_no, feature, value, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mean_rank
    FROM (SELECT record_no, latitude, longitude, depth, magnitude FROM finite_quakes)
        UNPIVOT (value FOR feature IN (latitude, longitude, depth, magnitude))
    WINDOW up_to AS (PARTITION BY feature ORDER BY value)
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
           min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies,
           corr(a.value, b.value) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked a JOIN ranked b ON a.record_no = b.record_no AND a.feature < b.feature
    GROUP BY 1, 2
),
features(name) AS (VALUES ('depth'), ('latitude'), ('longitude'), ('magnitude'))
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(row_count, 0) AS row_count,
       if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman
FROM features a JOIN features b ON a.name < b.name
LEFT JOIN pairs ON pairs.feature_a = a.name AND pairs.feature_b = b.name
