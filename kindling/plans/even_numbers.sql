SELECT n FROM numbers WHERE n % 2 = 0
