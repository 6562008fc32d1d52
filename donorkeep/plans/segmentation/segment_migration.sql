-- uses: quarter_end_segments
SELECT *, count(*) AS donors
FROM (
    SELECT quarter_end, lag(segment, 1, 'New') OVER (PARTITION BY donor_id ORDER BY quarter_end) AS from_segment,
           segment AS to_segment
    FROM quarter_end_segments
)
GROUP BY ALL
