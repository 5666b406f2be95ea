-- uses: readable_requests
SELECT * EXCLUDE (name), name.app, [name.major, name.minor, name.patch]::INT[] AS version
FROM (
    SELECT *, regexp_extract(split_part(package, '?', 1), '(?s)^(.+)-(\d{1,9})\.(\d{1,9})\.(\d{1,9})\.apk$',
                             ['app', 'major', 'minor', 'patch']) AS name
    FROM readable_requests
)
WHERE name.app <> ''
