list_reduce(
    list_filter(string_split(target_path, '/'), lambda name: name NOT IN ('', '.')),
    lambda path, name: if(name = '..' AND path <> '' AND NOT ends_with(path, '/..'),
                          regexp_replace(path, '/[^/]*$', ''), path || '/' || name),
    ''
)
