-- uses: aligned_donations
SELECT * FROM aligned_donations WHERE donation_date IS NOT NULL
