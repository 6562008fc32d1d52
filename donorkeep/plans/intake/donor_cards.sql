-- uses: parsed_cells
SELECT donor_id,
       trim(regexp_replace(gender, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS gender,
       years.as_number AS age,
       trim(regexp_replace(blood_group, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS blood_group,
       registered.as_date AS registration_date,
       trim(regexp_replace(donation_frequency, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS donation_frequency,
       last_gave.as_date AS last_donation_date,
       trim(regexp_replace(donor_status, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS donor_status,
       sheet_row
FROM donor_master m
LEFT JOIN parsed_cells years ON years.cell = m.age
LEFT JOIN parsed_cells registered ON registered.cell = m.registration_date
LEFT JOIN parsed_cells last_gave ON last_gave.cell = m.last_donation_date
