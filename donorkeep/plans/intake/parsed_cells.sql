-- Every distinct date or number cell of the two sheets, with what it reads as.
SELECT cell,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND bare >= '0001'
            THEN try_cast(left(bare, 10) AS DATE) END AS as_date,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE) END AS as_number
FROM (
    SELECT cell, trim(regexp_replace(cell, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS bare
    FROM (
        SELECT unnest([age, registration_date, last_donation_date]) AS cell FROM donor_master
        UNION
        SELECT unnest([donation_date, units_collected]) FROM donation_register
    )
)
