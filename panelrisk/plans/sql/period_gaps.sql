-- needs: featured
-- Adjacent surviving years of a firm more or less than one year apart.
SELECT ticker, year AS current_year, next_year, next_year - year AS gap
FROM labelled WHERE next_year IS NOT NULL AND next_year <> year + 1
