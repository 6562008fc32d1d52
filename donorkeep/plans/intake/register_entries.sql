-- uses: parsed_cells
SELECT donation_id,
       given.as_date AS donation_date,
       donor_id,
       trim(regexp_replace(blood_group, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS blood_group,
       units.as_number AS units_collected,
       trim(regexp_replace(donation_type, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS donation_type,
       trim(regexp_replace(collection_source, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS collection_source,
       camp_id,
       sheet_row,
       entered_at
FROM donation_register r
LEFT JOIN parsed_cells given ON given.cell = r.donation_date
LEFT JOIN parsed_cells units ON units.cell = r.units_collected
