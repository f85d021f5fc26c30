SELECT * FROM dim_geo
