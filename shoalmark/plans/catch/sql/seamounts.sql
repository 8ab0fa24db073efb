-- The area codes of the seamounts.
SELECT * FROM (VALUES
    (3, 24, 11), (3, 24, 12), (4, 27, 5), (5, 11, 8), (9, 31, 10), (10, 33, 6), (10, 33, 7), (10, 33, 8),
    (10, 40, 4), (10, 40, 5), (11, 42, 1), (11, 42, 2), (11, 42, 3), (67, 67, 1), (67, 67, 2)
) AS listed (major, minor, locality)
