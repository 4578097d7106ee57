-- uses: hourly_changes, fitted_coefficients
SELECT test_date, n AS n_train, count(*) AS n_test, beta_traffic, beta_rain, beta_wind,
    sqrt(avg((beta_traffic * t + beta_rain * r + beta_wind * w - y) ** 2)) AS test_rmse,
    sqrt(avg(default_error ** 2)) AS default_rmse, sqrt(avg(y * y)) AS no_change_rmse
FROM hourly_changes JOIN fitted_coefficients ON test_date = day
GROUP BY ALL
