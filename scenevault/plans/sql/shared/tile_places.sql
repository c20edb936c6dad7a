-- Corner, cell and curve index of every valid tile that any table names.
WITH RECURSIVE names AS (
    SELECT url AS name FROM cached_links UNION SELECT url FROM item_documents
    UNION SELECT id FROM archive_scenes),
letters AS (
    SELECT tile, try_cast(tile[1:2] AS INTEGER) AS zone,
           instr('CDEFGHJKLMNPQRSTUVWX', tile[3]) AS band,
           instr(['STUVWXYZ', 'ABCDEFGH', 'JKLMNPQR'][zone % 3 + 1], tile[4]) AS col,
           instr(['FGHJKLMNPQRSTUVABCDE', 'ABCDEFGHJKLMNPQRSTUV'][zone % 2 + 1], tile[5]) AS row_no
    FROM (SELECT DISTINCT regexp_extract(name, '\.T([0-9]{2}[A-Z]{3})\.', 1) AS tile FROM names)),
grid AS (
    SELECT tile, zone, (col - 5) * 1e5 / 6364902.166165086 AS eta,
           ((row_no - 1) * 1e5 + k * 2e6) / 6364902.166165086 AS xi
    FROM letters, generate_series(-5, 5) AS cycles(k)
    WHERE zone BETWEEN 1 AND 60 AND band > 0 AND col > 0 AND row_no > 0
    QUALIFY row_number() OVER (PARTITION BY tile ORDER BY
        abs(row_no * 100 - 50 + k * 2000 - 111 * IF(band = 20, 78, band * 8 - 84))) = 1),
sphere AS (
    SELECT tile, zone,
           xi - sum(b * sin(2 * j * xi) * cosh(2 * j * eta) ORDER BY j) AS north,
           eta - sum(b * cos(2 * j * xi) * sinh(2 * j * eta) ORDER BY j) AS east
    FROM grid, (VALUES (1, 8.377321640579e-4), (2, 5.905870152e-8), (3, 1.6734827e-10)) AS s(j, b)
    GROUP BY tile, zone, xi, eta),
corners AS (
    SELECT tile, zone * 6 - 183 + degrees(atan2(sinh(east), cos(north))) AS angle,
           asin(sin(north) / cosh(east)) AS chi,
           angle - 360 * IF(abs(angle) > 180, sign(angle), 0) AS lon,
           degrees(chi + 3.356551469133e-3 * sin(2 * chi) + 6.571873199e-6 * sin(4 * chi)
                   + 1.7646404e-8 * sin(6 * chi) + 5.38775e-11 * sin(8 * chi)) AS lat,
           least(floor((lon + 180) / 360 * 16384), 16383)::INTEGER AS x,
           least(floor((lat + 90) / 180 * 16384), 16383)::INTEGER AS y
    FROM sphere),
walk(tile, s, u, v, d) AS (
    SELECT tile, 8192, x, y, 0::BIGINT FROM corners
    UNION ALL
    SELECT tile, s // 2,
           CASE WHEN v >= s THEN u % s WHEN u >= s THEN s - 1 - v ELSE v END,
           CASE WHEN v >= s THEN v - s WHEN u >= s THEN 2 * s - 1 - u ELSE u END,
           d + s * s * xor(3 * (u // s), v // s)
    FROM walk WHERE s > 0)
SELECT tile, lon, lat, x, y, d AS curve_index FROM corners JOIN walk USING (tile) WHERE s = 0
