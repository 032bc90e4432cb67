-- Countries whose population fits an unsigned 32-bit column.
SELECT id, country_name, continent, population FROM country WHERE population BETWEEN 0 AND 4294967295
