-- uses: hourly_changes, fitted_coefficients
SELECT id_location, n AS n_rows, beta_traffic, beta_rain, beta_wind,
    sqrt(avg((beta_traffic * t + beta_rain * r + beta_wind * w - y) ** 2)) AS rmse,
    sqrt(avg(default_error ** 2)) AS default_rmse
FROM hourly_changes JOIN fitted_coefficients ON city = id_location
GROUP BY ALL
