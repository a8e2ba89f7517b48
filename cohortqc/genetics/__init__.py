"""Call-level analyses that help explain or validate heterozygous counts."""
