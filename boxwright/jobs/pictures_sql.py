"""DuckDB reference queries over the standard tables for the image job outputs that need no pixel decoding."""

STORED_PICTURES_SQL = """
SELECT path, modified_at, octet_length(content) AS n_bytes, sha256(content) AS content_sha256 FROM image_files
"""

HEADER_SIZES_SQL = """
WITH headers AS (
    SELECT path, TRY_CAST('0x' || hex(content)[33:40] AS BIGINT) AS width,
           TRY_CAST('0x' || hex(content)[41:48] AS BIGINT) AS height
    FROM image_files
    WHERE starts_with(hex(content), '89504E470D0A1A0A0000000D49484452') AND octet_length(content) >= 33
), sizes AS (
    SELECT path, width::INT AS width, height::INT AS height FROM headers
    WHERE least(width, height) > 0 AND greatest(width, height) < 2 ** 31
), catalogue AS (
    SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY path ORDER BY image_id) = 1
)
SELECT path, image_id, sizes.width, sizes.height, sizes.width / sizes.height AS aspect_ratio,
       CASE WHEN sizes.width IS NULL THEN 'no_header'
            WHEN image_id IS NULL THEN 'uncatalogued'
            WHEN sizes.width = catalogue.width AND sizes.height = catalogue.height THEN 'agrees'
            ELSE 'differs' END AS status
FROM image_files LEFT JOIN sizes USING (path) LEFT JOIN catalogue USING (path)
"""
