-- uses: download_window_totals
SELECT success, failure FROM download_window_totals
