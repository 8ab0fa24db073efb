-- The forty combinations of major area and fishery.
SELECT * FROM (SELECT unnest([1, 3, 4, 5, 6, 7, 8, 9]) AS major), (SELECT unnest([1, 2, 3, 4, 5]) AS fid)
