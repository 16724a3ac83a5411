list_sort(list($1))[(count(*) * $2 + 99) // 100]
