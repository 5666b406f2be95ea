-- uses: parsed_requests
SELECT *, make_timestamp(epoch_us(try_strptime(regexp_replace(time_text, 'GMT|UTC', '+0000'), '%d/%b/%Y:%H:%M:%S %z')))
          AS log_ts
FROM parsed_requests
WHERE regexp_full_match(time_text, '\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3} (GMT|UTC|[+-]((0\d|1[0-7])[0-5]\d|1800))')
  AND log_ts IS NOT NULL
