SELECT year, 'Average Magnitude' AS series, avg_magnitude AS value FROM yearly_table
UNION ALL
SELECT year, 'Maximum Magnitude', max_magnitude FROM yearly_table
