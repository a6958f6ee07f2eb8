"""Column rules shared by the jobs: text cleaning, number coercion, time
arithmetic and price phases. Every rule is a built-in Spark expression."""
