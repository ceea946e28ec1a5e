-- The seasons that cleaning knows, as the site writes them.
SELECT printf('%02d/%02d', first_year, first_year + 1) AS season FROM range(2, 23) AS years(first_year)
