SELECT user_id, signup_us, first_us, last_us, n_dated FROM activations WHERE partition_day = '20240410'
