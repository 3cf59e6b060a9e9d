SELECT fields[1] AS userid, fields[2] AS "timestamp", fields[3] AS artid, fields[4] AS artname,
    fields[5] AS traid, fields[6] AS traname
FROM archived_rows
WHERE archive = 'listens'
