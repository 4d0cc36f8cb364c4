SELECT * EXCLUDE (bulan) FROM {{monthly_user_growth}}
