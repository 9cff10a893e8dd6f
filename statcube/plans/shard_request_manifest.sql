-- Reference SQL (DuckDB dialect) over the landed tables: one small-area request per
-- building type and vintage.
WITH t AS (SELECT DISTINCT code AS building_type FROM code_lists WHERE dimension = 'BUILDING_TYPE'),
f AS (SELECT * FROM (VALUES ('BA_SA2_2016-21', 'https://sdmx.example.org/rest/data/AGENCY,BA_SA2_2016-21,1.0.0/'),
                            ('BA_SA2', 'https://sdmx.example.org/rest/data/AGENCY,BA_SA2,2.0.0/')) v(dataflow, base))
SELECT f.dataflow, t.building_type, '...' || t.building_type || '.SA2..M' AS series_key,
       f.base || '...' || t.building_type || '.SA2..M' || '?dimensionAtObservation=AllDimensions' AS url
FROM f CROSS JOIN t
