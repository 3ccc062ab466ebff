-- Every border vertex projected to spherical Mercator (x = lon*pi/180, y = ln(tan(pi/4 + lat*pi/360))).
WITH parsed AS (
    SELECT path, feature_idx, name,
           CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
                ELSE CAST(coordinates AS DOUBLE[][][][]) END AS g
    FROM area_borders
)
SELECT path, feature_idx, name,
       list_transform(g, lambda poly: list_transform(poly, lambda ring: list_transform(ring,
           lambda p: [p[1] * pi() / 180.0, ln(tan(pi() / 4.0 + p[2] * pi() / 360.0))]))) AS geometry
FROM parsed
