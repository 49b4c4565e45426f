SELECT prefix, item_a, item_b,
       prefix || repeat('*', len(list_filter(string_split(prefix, ','),
                                             lambda x: x = 'entryNum32763205811'))) AS marked_prefix
FROM candidates
