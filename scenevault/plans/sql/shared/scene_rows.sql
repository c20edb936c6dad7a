-- NaN needs its own test: Parquet statistics leave it out, and range tests are folded by them.
SELECT *, nullif(regexp_extract(id, '\.T([0-9]{2}[A-Z]{3})\.', 1), '') AS tile,
       bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax,
       coalesce(abs(bbox.xmin) <= 180 AND abs(bbox.xmax) <= 180 AND abs(bbox.ymin) <= 90
                AND abs(bbox.ymax) <= 90 AND bbox.ymin <= bbox.ymax
                AND isfinite(bbox.xmin + bbox.ymin + bbox.xmax + bbox.ymax), false) AS has_box
FROM archive_scenes
