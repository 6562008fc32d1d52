-- uses: clean_donors, aligned_donations
SELECT 'donor_master' AS table_name,
       unnest(['donor_id', 'gender', 'age', 'blood_group', 'registration_date', 'donation_frequency',
               'last_donation_date', 'donor_status']) AS column_name,
       unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS column_no,
       unnest(['string', 'string', 'double', 'string', 'date', 'string', 'date', 'string']) AS data_type,
       unnest(['primary']) AS key_role,
       count(*) AS row_count,
       count(*) - unnest([count(donor_id), count(gender), count(age), count(blood_group), count(registration_date),
                          count(donation_frequency), count(last_donation_date), count(donor_status)]) AS null_count
FROM clean_donors
UNION ALL
SELECT 'donation_register',
       unnest(['donation_id', 'donation_date', 'donor_id', 'blood_group', 'units_collected', 'donation_type',
               'collection_source', 'camp_id']),
       unnest([1, 2, 3, 4, 5, 6, 7, 8]),
       unnest(['string', 'date', 'string', 'string', 'double', 'string', 'string', 'string']),
       unnest(['primary', NULL, 'foreign']),
       count(*),
       count(*) - unnest([count(donation_id), count(donation_date), count(donor_id), count(blood_group),
                          count(units_collected), count(donation_type), count(collection_source), count(camp_id)])
FROM aligned_donations
