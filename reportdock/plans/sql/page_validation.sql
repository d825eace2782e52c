-- uses: checked_pages
SELECT page_id, state, row_count, header_label, header_value, misfiltered FROM checked_pages
