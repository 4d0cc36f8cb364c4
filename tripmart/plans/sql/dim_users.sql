SELECT
    id, email, username, fullname, phone_number, gender, city, province,
    year(created_at)::INTEGER AS tahun,
    ['Jan', 'Feb', 'Mar', 'Apr', 'Mei', 'Jun', 'Jul', 'Agu', 'Sep', 'Okt', 'Nov', 'Des']
        [month(created_at)] AS bulan,
    day(created_at)::INTEGER AS tanggal,
    created_at::DATE::TIMESTAMP AS tanggallengkap
FROM users
