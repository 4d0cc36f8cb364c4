SELECT *, sum(new_users) OVER (ORDER BY tahun, month)::BIGINT AS total_users
FROM (
    SELECT tahun, month(tanggallengkap)::INTEGER AS month, bulan, count(*) AS new_users
    FROM {{dim_users}}
    WHERE tahun IS NOT NULL
    GROUP BY ALL
)
