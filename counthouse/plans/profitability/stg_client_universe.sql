SELECT * FROM a_resumo_nuc_fm AS units(c_nuc, nif, c_gestor, c_orgao, nome_nuc)
