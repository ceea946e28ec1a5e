-- uses: careers
-- Each adult's unrounded rate, with the true shares of adults below it and up to it.
SELECT *, (rank() OVER (ORDER BY rate) - 1) / count(*) OVER () AS below, cume_dist() OVER (ORDER BY rate) AS up_to
FROM (SELECT code, missed / (age - 18) AS rate FROM careers WHERE kept AND age > 18)
