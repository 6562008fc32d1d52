-- uses: rfm_segments
SELECT segment_no, segment, count(donor_id) AS donors,
       count(donor_id) / nullif(sum(count(donor_id)) OVER (), 0) AS share
FROM (VALUES (1, 'Loyal Donors'), (2, 'Active Donors'), (3, 'At-Risk Donors'), (4, 'Lost Donors'))
    s(segment_no, segment)
LEFT JOIN rfm_segments USING (segment)
GROUP BY segment_no, segment
