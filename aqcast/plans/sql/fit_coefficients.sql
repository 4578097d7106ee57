-- uses: hourly_changes, fitted_coefficients
SELECT count(*) AS n_rows, any_value(beta_traffic) AS beta_traffic,
    any_value(beta_rain) AS beta_rain, any_value(beta_wind) AS beta_wind,
    sqrt(avg((beta_traffic * t + beta_rain * r + beta_wind * w - y) ** 2)) AS rmse,
    sqrt(avg(default_error ** 2)) AS default_rmse
FROM hourly_changes LEFT JOIN fitted_coefficients ON city IS NULL AND test_date IS NULL
