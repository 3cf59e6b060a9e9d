SELECT fields[1] AS userid, fields[2] AS gender, fields[3] AS age, fields[4] AS country,
    fields[5] AS registered
FROM archived_rows
WHERE archive = 'profiles'
