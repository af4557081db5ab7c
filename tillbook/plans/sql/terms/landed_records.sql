SELECT * FROM judged_documents WHERE trusted
