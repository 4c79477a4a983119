SELECT source_file, line_no, name, age, height FROM people
