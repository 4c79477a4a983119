SELECT p.name, p.age, p.height, r.city FROM people p JOIN residences r ON p.name = r.name
