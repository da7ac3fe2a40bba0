SELECT line_no, url,
       string_split(url, '/')[-1] AS slug,
       coalesce(list_filter(string_split(regexp_replace(url, '(?s)[?#].*', ''), '/')[4:], lambda s: s <> '')[-1], '')
           AS path_slug
FROM (SELECT line_no, trim(line, E' \t\r\n') AS url FROM category_urls)
WHERE starts_with(url, 'https://')
