SELECT * FROM category_label_map
